"""Jobs that incrementally update tables as data arrives and resume after a restart."""
