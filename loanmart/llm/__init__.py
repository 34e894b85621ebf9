"""Operators that turn raw text, pages, chats and embeddings into training data.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; each module also holds the job that applies its operator to
one of the standard tables with production parameters.
"""
