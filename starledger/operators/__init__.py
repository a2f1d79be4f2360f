"""Reusable DataFrame operators; none of them knows the warehouse's table names."""
