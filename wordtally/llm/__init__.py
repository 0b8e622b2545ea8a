"""Preparation of language-model training text: operators on documents and web pages."""
