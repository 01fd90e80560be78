"""Fitted models: propensity, expected spend, uplift, value tiers and click conversion."""
