"""Spec-driven jobs that operate on catalog tables and work with any dimension."""
