"""The engine object and the named jobs built from the operators."""
