"""Structured Streaming jobs over the sales feed and the shipment status log."""
