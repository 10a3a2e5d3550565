{{registry_names}}
