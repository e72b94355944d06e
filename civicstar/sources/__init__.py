"""Sources: raw inputs turned into observations, facts, rejects and dimension rows."""
