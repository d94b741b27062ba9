"""Plans: whole jobs composed from the operators, in dependency order."""
