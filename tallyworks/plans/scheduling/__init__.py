"""Table logic for a daily batch scheduler: which jobs are runnable, and in what order."""
