"""Batch DataFrame transformations for analysing calls, messages and progress logs."""
