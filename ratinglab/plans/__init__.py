"""Jobs: each takes a session and the folder holding the stored tables and
returns a DataFrame, writing the intermediates that later jobs reuse."""
