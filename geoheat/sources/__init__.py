"""Table and text readers, CSV sinks and the shared output folder."""
