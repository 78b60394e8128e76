"""Column expressions: click decoding, packed-store codecs and display text.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the JVM and works
the same on batch and streaming DataFrames.
"""
