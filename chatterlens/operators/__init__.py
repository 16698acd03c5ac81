"""Composable DataFrame operators. Stateless ones work on tables and streams alike."""
