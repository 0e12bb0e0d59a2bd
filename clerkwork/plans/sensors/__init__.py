"""Machine sensor rules, readings, alerts and analytics."""
