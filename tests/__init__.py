"""Tests for wireloom. All hosts, accounts and log lines are synthetic."""
