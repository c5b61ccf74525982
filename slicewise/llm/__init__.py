"""Text corpus preprocessing for language models: archiving, scanning, filtering, deduplication and tokenization.

Row-wise operators add their results as columns, overwriting any existing columns with the same names.
They require no shuffle and preserve all rows and other columns, so ids may be null or duplicated. Null text is
treated as empty, and invalid UTF-8 bytes are treated as replacement characters. Offsets are zero-based,
end-exclusive and measured in code points.
"""
