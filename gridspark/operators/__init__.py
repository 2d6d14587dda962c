"""Reusable building blocks of the reports."""
