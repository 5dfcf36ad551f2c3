"""Fixed settings that make the built-in queries' results reproducible."""

from datetime import UTC, datetime

# Observations after this timestamp are treated as future-dated.
AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
