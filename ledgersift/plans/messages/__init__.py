"""Convert directories of payment messages into screening requests for replay, without sending them."""
