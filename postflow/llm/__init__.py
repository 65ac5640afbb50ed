"""Steps that turn a text corpus into training data.

Each module holds one step as plain ``DataFrame -> DataFrame`` functions; ``jobs``
applies the steps to the corpus tables of a data folder.
"""
