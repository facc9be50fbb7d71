"""Transform downloaded CSV lines into long-format price panels."""
