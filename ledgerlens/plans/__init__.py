"""Whole report plans composed from the operators, and the jobs that run them on stored tables."""
