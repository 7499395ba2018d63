"""Conform core-banking tables to the layouts that monitoring and risk systems read."""
