"""Named catalogue jobs: each reads the catalogue tables from a folder and returns a DataFrame."""
