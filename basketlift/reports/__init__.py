"""Downstream reports on a measurement: match quality, lift breakdowns and click journeys."""
