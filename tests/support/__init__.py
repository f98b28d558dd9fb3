"""Test data and independent reference implementations for verifying results."""
