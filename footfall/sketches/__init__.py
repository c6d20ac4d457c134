"""Approximate reports that accept a documented error in exchange for bounded memory or less computation."""
