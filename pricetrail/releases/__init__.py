"""Release tracking: download planning, landed releases, and the statistics office's price revisions."""
