"""Models that complement the fixed rules by ranking, clustering and screening debits."""
