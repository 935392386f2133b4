"""Table loading, the activity stream, lookup fetching and sinks."""
