"""Reports on monitored customers, for compliance staff and examiners."""
