"""Property listings: ingestion, drift-gated retraining, pricing and explanations."""
