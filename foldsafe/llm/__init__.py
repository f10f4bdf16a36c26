"""Operators that turn a crawl of texts, vectors and chats into training data for language models."""
