"""Column expressions for the plant's and the ERP's text, date, branch and payload formats.

The functions take column names. Each passes its whole expression to Spark as a single SQL string,
because building the same tree with the Column API costs one JVM round trip per node.
"""
