"""Column helpers shared by the operators: vocabularies, rounding, time and text formats."""
