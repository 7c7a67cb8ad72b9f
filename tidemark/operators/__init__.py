"""Generic DataFrame transformations for keyed tables and change feeds."""
