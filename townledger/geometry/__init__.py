"""Read and repair place boundaries, build compact meshes and prepare maps."""
