"""Sources: change-feed decoding, typed changelogs, dimensions and the table catalog."""
