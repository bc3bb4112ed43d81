"""Lazy DataFrame operators: cleaning, journeys, attribution, reports and checks."""
