"""Telemetry models: usage profiles, error risk, load forecasting and anomaly detection."""
