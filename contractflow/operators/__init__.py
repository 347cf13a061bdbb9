"""Generic DataFrame transformations, independent of the weather and exchange rate domains."""
