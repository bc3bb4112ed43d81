"""Jobs: operators wired to the tables of a data folder, with checks before writes."""
