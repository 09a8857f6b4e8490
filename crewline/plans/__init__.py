"""Roster rules, stages, audits and loads composed from the general operators."""
