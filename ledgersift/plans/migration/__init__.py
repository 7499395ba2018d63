"""Migrate an acquired bank's customers, accounts, history, risk data and lists to the acquirer.

The *source* is the acquired bank's staged data and the *target* is the acquiring bank's monitoring
system. ``customers`` builds the key map between the two, which most other modules join to.
"""
