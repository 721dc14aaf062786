"""Operators that turn raw documents, web pages and chats into training data for language models.

The rest of the library does not depend on this subpackage.
"""
