"""Generic DataFrame operators, independent of the repository and event schemas."""
