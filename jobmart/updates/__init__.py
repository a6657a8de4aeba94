"""Merge posting updates into the stored tables and derive their change history."""
