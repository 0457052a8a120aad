"""Sources and sinks: CSV objects and staging directories, the object
catalogue and its records as tables, and text corpora."""
