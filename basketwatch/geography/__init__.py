"""Delivery fee analysis by customer location."""
