"""Reusable DataFrame steps: relational, spatial, clustering, generators."""
