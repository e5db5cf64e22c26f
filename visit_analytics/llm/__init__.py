"""Operators that turn raw crawls and chat logs into language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies every operator to a folder of tables. Nothing else in the library
imports this subpackage.
"""
