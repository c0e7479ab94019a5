"""Writers that save reports as table folders, replacing the previous output."""
