"""DataFrame -> DataFrame operators over lines, documents, topic records and load attempts."""
