"""Writers that overwrite previous output with a directory of part files, and their corresponding readers."""
