"""Spark ML models trained on the shipment fact table."""
