"""Health monitoring for the prediction services, based on their telemetry events."""
