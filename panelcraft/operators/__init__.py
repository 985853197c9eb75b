"""DataFrame -> DataFrame operators over customer panels, scores and trial histories."""
