"""Declarative freight data model: categorical vocabularies, the twelve source feeds and the star schema."""
