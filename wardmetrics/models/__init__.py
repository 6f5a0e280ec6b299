"""Statistical models for risk adjustment, planning and facility comparison."""
