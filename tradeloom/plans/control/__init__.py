"""Jobs for the control table and run log, which track extract load eligibility and run outcomes."""
