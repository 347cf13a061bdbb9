"""Run plans derived from the contracts: requests to send and tables to create."""
