"""DataFrame -> DataFrame operators of the line-to-fact job and its reports."""
