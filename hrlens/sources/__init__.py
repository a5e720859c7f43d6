"""Inputs and outputs: the HR tables, the staff extract, CSV reports and dumps."""
