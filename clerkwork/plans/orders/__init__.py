"""Emailing printed purchase orders to suppliers."""
