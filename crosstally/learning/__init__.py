"""Jobs that train on data before a cutoff date and score data on or after it.

The model is published under ``output``. Later runs reuse it and skip training. Every run also
publishes the model's error alongside that of a constant baseline.
"""
