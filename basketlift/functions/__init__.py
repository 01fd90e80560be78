"""Shared column expressions for dates, monetary amounts, ad conditions and value segments."""
