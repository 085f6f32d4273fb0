"""Sales target planning and attainment tracking."""
