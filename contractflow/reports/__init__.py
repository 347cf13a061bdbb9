"""Typed views of raw deliveries and API responses, plus reports on those inputs, the final tables and the run log."""
